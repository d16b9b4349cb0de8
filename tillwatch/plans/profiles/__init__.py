"""Loading, building and maintaining the card profiles."""

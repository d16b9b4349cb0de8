-- The located postcodes.
-- uses: places
SELECT postcode, lat, lon FROM places WHERE located

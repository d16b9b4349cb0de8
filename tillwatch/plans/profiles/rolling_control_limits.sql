-- uses: rolling_sums
SELECT txn_id, card_id, n::INT AS n_amounts, total / n AS mean_amount, deviation AS sd_amount,
       (total + 3 * root_scatter) / n AS ucl, (amount > ucl) IS TRUE AS over_limit
FROM rolling_sums

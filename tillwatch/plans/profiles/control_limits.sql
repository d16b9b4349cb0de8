-- uses: latest_genuine
SELECT card_id, count(*)::INT AS n_amounts, avg(amount) AS mean_amount, stddev_pop(amount) AS sd_amount,
       (sum(amount) + 3 * sqrt(count(*) * sum(amount::HUGEINT * amount) - sum(amount) * sum(amount))) / count(*) AS ucl
FROM latest_genuine GROUP BY card_id

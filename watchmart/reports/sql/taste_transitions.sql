-- uses: search_taste
SELECT category_m6, category_m7, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY category_m6) AS share
FROM search_taste
GROUP BY category_m6, category_m7

-- uses: white_space, keyword_dimension
SELECT lower(trim(keyword, characters)) AS normalized_keyword, category_std AS category
FROM keyword_dimension, white_space
WHERE category_std IS NOT NULL

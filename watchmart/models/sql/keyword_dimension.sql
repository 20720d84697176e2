-- uses: white_space
SELECT DISTINCT ON (lower(trim(keyword, characters))) keyword, category_std
FROM keyword_mapping, white_space
ORDER BY category_std DESC NULLS LAST, keyword DESC NULLS LAST

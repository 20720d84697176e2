-- uses: flat_content
SELECT * FROM flat_content WHERE total_duration NOT BETWEEN 0 AND 86400

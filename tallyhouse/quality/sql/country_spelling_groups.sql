-- uses: grouped_spellings
SELECT * FROM grouped_spellings

SELECT is_original_title, tconst, region_code, language_code, year FROM fact

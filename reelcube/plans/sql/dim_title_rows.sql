SELECT tconst, primary_title, title_type, runtime_minutes, average_rating, num_votes,
       localization_count, num_regions, num_languages
FROM titles

SELECT tconst, localization_count, num_regions, num_languages FROM stats

-- uses: custom_range_figures
SELECT * EXCLUDE (campaignCustomRangeUniqueUsers) FROM custom_range_figures

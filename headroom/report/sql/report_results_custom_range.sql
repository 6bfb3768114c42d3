-- uses: custom_range_figures
SELECT * EXCLUDE (instance) FROM custom_range_figures WHERE instance = 'main'

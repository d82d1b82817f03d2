SELECT day, list(category ORDER BY category) AS categories,
    list(CASE WHEN NOT filled THEN mcap END ORDER BY category) AS mcaps
FROM category_panel GROUP BY day

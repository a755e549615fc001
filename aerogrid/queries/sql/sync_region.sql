SELECT * FROM live_forecast WHERE latitude BETWEEN 56 AND 71 AND longitude BETWEEN 3 AND 36

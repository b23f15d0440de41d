SELECT * FROM predictions

SELECT (SELECT count(*) FROM pairs) AS n_pairs, count(*) AS n_predicted,
       sqrt(avg((prediction - watch_count) ** 2)) AS rmse
FROM predictions

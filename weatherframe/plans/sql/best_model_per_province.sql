WITH complete AS (
    SELECT * FROM served_pairs QUALIFY count(*) OVER (PARTITION BY src_ord, variable) = 3
), scored AS (
    SELECT province, variable, model, model_no, count(*) AS n_hours, sqrt(avg(error ** 2)) AS rmse
    FROM complete GROUP BY ALL
)
SELECT province, variable, n_hours, model AS best_model, rmse AS best_rmse,
    lead(model) OVER ranking AS second_model, lead(rmse) OVER ranking AS second_rmse
FROM scored
WINDOW ranking AS (PARTITION BY province, variable ORDER BY round(rmse, 6), model_no)
QUALIFY row_number() OVER ranking = 1

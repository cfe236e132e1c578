-- One row per loaded prediction, variable and model.
WITH cells AS (
    SELECT src_ord, unnest(range(12)) AS place,
        unnest([*COLUMNS('_(random_forest|linear_regression|gbt)$')]) AS predicted
    FROM finite_predictions
)
SELECT src_ord,
    ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation'][place // 3 + 1]
        AS variable,
    place % 3 AS model_no, ['Random_Forest', 'Linear_Regression', 'GBT'][model_no + 1] AS model,
    predicted
FROM cells

SELECT src_ord, run_id, province, datetime,
    {'Random_Forest': temperature_2m_random_forest,
     'Linear_Regression': temperature_2m_linear_regression,
     'GBT': temperature_2m_gbt} AS temperature_2m,
    {'Random_Forest': relative_humidity_2m_random_forest,
     'Linear_Regression': relative_humidity_2m_linear_regression,
     'GBT': relative_humidity_2m_gbt} AS relative_humidity_2m,
    {'Random_Forest': wind_speed_10m_random_forest,
     'Linear_Regression': wind_speed_10m_linear_regression,
     'GBT': wind_speed_10m_gbt} AS wind_speed_10m,
    {'Random_Forest': precipitation_random_forest,
     'Linear_Regression': precipitation_linear_regression,
     'GBT': precipitation_gbt} AS precipitation
FROM finite_predictions

SELECT variable, unnest(['Random_Forest', 'Linear_Regression', 'GBT']) AS model
FROM unnest(['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation'])
    AS names(variable)

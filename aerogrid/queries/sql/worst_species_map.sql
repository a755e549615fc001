SELECT latitude, longitude, valid_utc,
       max(raw_value) FILTER (constituent_type = 'Alnus') AS alder,
       max(raw_value) FILTER (constituent_type = 'Betula') AS birch,
       max(raw_value) FILTER (constituent_type = 'Poaceae') AS grasses,
       max(raw_value) FILTER (constituent_type = 'Ambrosia') AS ragweed,
       max(raw_value) FILTER (constituent_type = 'Artemisia') AS mugwort,
       max(raw_value) FILTER (constituent_type = '64002') AS olive,
       arg_max(level, severity) AS worst_level,
       first(constituent_type ORDER BY severity DESC, raw_value DESC, constituent_type)
           AS worst_species
FROM live_hours JOIN levels USING (constituent_type)
WHERE value > above AND value <= up_to GROUP BY ALL

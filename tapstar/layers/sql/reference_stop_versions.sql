-- Every raw row cleaned; an id's best row has preference 1.
SELECT arrid AS id,
       CASE WHEN regexp_full_match(arrversion, ' *[+-]?\d+ *') THEN TRY_CAST(arrversion AS INTEGER) END AS version,
       trim(arrname, ' ') AS nom,
       CASE WHEN regexp_full_match(trim(arrxepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(arrxepsg2154 AS DOUBLE))
            THEN TRY_CAST(arrxepsg2154 AS DOUBLE) END AS x_lambert93,
       CASE WHEN regexp_full_match(trim(arryepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(arryepsg2154 AS DOUBLE))
            THEN TRY_CAST(arryepsg2154 AS DOUBLE) END AS y_lambert93,
       trim(arrtown, ' ') AS commune,
       arrpostalregion AS code_insee_commune,
       trim(arrtype, ' ') AS mode,
       arrfarezone AS zone_tarifaire,
       zdaid AS zone_arrets_id,
       arrgeopoint AS geopoint,
       arrchanged AS derniere_modification,
       _ingested_at,
       row_number() OVER (
           PARTITION BY arrid
           ORDER BY version DESC, arrversion DESC, arrchanged DESC, _ingested_at DESC, nom DESC, x_lambert93 DESC,
                    y_lambert93 DESC, commune DESC, code_insee_commune DESC, mode DESC,
                    zone_tarifaire DESC, zone_arrets_id DESC, geopoint DESC
       ) AS preference
FROM reference_stops

-- Every raw row cleaned; an id's best row has preference 1.
SELECT artid AS id,
       CASE WHEN regexp_full_match(artversion, ' *[+-]?\d+ *') THEN TRY_CAST(artversion AS INTEGER) END AS version,
       trim(artname, ' ') AS nom,
       CASE WHEN regexp_full_match(trim(artxepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(artxepsg2154 AS DOUBLE))
            THEN TRY_CAST(artxepsg2154 AS DOUBLE) END AS x_lambert93,
       CASE WHEN regexp_full_match(trim(artyepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(artyepsg2154 AS DOUBLE))
            THEN TRY_CAST(artyepsg2154 AS DOUBLE) END AS y_lambert93,
       trim(arttown, ' ') AS commune,
       artpostalregion AS code_insee_commune,
       trim(arttype, ' ') AS mode,
       artfarezone AS zone_tarifaire,
       arrid AS arret_reference_id,
       artgeopoint AS geopoint,
       artchanged AS derniere_modification,
       _ingested_at,
       row_number() OVER (
           PARTITION BY artid
           ORDER BY version DESC, artversion DESC, artchanged DESC, _ingested_at DESC, nom DESC, x_lambert93 DESC,
                    y_lambert93 DESC, commune DESC, code_insee_commune DESC, mode DESC,
                    zone_tarifaire DESC, arret_reference_id DESC, geopoint DESC
       ) AS preference
FROM operator_stops

-- Every raw row cleaned; an id's best row has preference 1.
SELECT zdcid AS id,
       CASE WHEN regexp_full_match(zdcversion, ' *[+-]?\d+ *') THEN TRY_CAST(zdcversion AS INTEGER) END AS version,
       trim(zdcname, ' ') AS nom,
       CASE WHEN regexp_full_match(trim(zdcxepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(zdcxepsg2154 AS DOUBLE))
            THEN TRY_CAST(zdcxepsg2154 AS DOUBLE) END AS x_lambert93_centroide,
       CASE WHEN regexp_full_match(trim(zdcyepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(zdcyepsg2154 AS DOUBLE))
            THEN TRY_CAST(zdcyepsg2154 AS DOUBLE) END AS y_lambert93_centroide,
       trim(zdctown, ' ') AS commune,
       zdcpostalregion AS code_insee_commune,
       trim(zdctype, ' ') AS mode_dominant,
       zdcchanged AS derniere_modification,
       _ingested_at,
       row_number() OVER (
           PARTITION BY zdcid
           ORDER BY version DESC, zdcversion DESC, zdcchanged DESC, _ingested_at DESC, nom DESC,
                    x_lambert93_centroide DESC, y_lambert93_centroide DESC, commune DESC,
                    code_insee_commune DESC, mode_dominant DESC
       ) AS preference
FROM interchange_zones

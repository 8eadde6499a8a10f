-- Every raw row cleaned; an id's best row has preference 1.
SELECT zdaid AS id,
       CASE WHEN regexp_full_match(zdaversion, ' *[+-]?\d+ *') THEN TRY_CAST(zdaversion AS INTEGER) END AS version,
       trim(zdaname, ' ') AS nom,
       CASE WHEN regexp_full_match(trim(zdaxepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(zdaxepsg2154 AS DOUBLE))
            THEN TRY_CAST(zdaxepsg2154 AS DOUBLE) END AS x_lambert93_centroide,
       CASE WHEN regexp_full_match(trim(zdayepsg2154, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(zdayepsg2154 AS DOUBLE))
            THEN TRY_CAST(zdayepsg2154 AS DOUBLE) END AS y_lambert93_centroide,
       trim(zdatown, ' ') AS commune,
       zdapostalregion AS code_insee_commune,
       trim(zdatype, ' ') AS mode,
       zdcid AS zone_correspondance_id,
       zdachanged AS derniere_modification,
       _ingested_at,
       row_number() OVER (
           PARTITION BY zdaid
           ORDER BY version DESC, zdaversion DESC, zdachanged DESC, _ingested_at DESC, nom DESC,
                    x_lambert93_centroide DESC, y_lambert93_centroide DESC, commune DESC,
                    code_insee_commune DESC, mode DESC, zone_correspondance_id DESC
       ) AS preference
FROM stop_areas

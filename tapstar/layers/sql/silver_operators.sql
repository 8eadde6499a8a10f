SELECT trim(operatorref, ' ') AS id,
       trim(operatorname, ' ') AS nom,
       trim(town, ' ') AS ville,
       trim(phone, ' ') AS telephone,
       trim(url, ' ') AS site_web,
       trim(o.email, ' ') AS email
FROM transit_operators o
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY _ingested_at DESC, nom DESC, ville DESC, telephone DESC, site_web DESC, trim(o.email, ' ') DESC
) = 1

-- Every raw row cleaned; an id's best row has preference 1.
SELECT id_line AS id,
       trim(name_line, ' ') AS nom,
       trim(shortname_line, ' ') AS nom_court,
       trim(transportmode, ' ') AS mode,
       trim(transportsubmode, ' ') AS sous_mode,
       trim(operatorref, ' ') AS transporteur_id,
       trim(operatorname, ' ') AS transporteur_nom,
       trim(networkname, ' ') AS reseau_commercial,
       id_groupoflines AS groupe_lignes_id,
       valid_fromdate AS date_debut_activation,
       valid_todate AS date_fin_activation,
       upper(trim(status, ' ')) AS statut,
       privatecode,
       _ingested_at,
       row_number() OVER (
           PARTITION BY id_line
           ORDER BY coalesce(upper(status) = 'ACTIVE', false) DESC, _ingested_at DESC, nom DESC, nom_court DESC,
                    mode DESC, sous_mode DESC, transporteur_id DESC, transporteur_nom DESC, reseau_commercial DESC,
                    id_groupoflines DESC, valid_fromdate DESC, valid_todate DESC, statut DESC, privatecode DESC
       ) AS preference
FROM transit_lines

SELECT groupe_lignes_id AS id_groupe_lignes, id AS id_ligne_commerciale_exemple,
       nom, nom_court, mode, sous_mode, transporteur_id, reseau_commercial, statut
FROM silver_lines
WHERE groupe_lignes_id IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY groupe_lignes_id)

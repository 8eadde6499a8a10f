"""DDL schemas for the raw tables that are read as streams."""

RAIL_DAILY_SCHEMA = """
    jour string, code_stif_trns string, code_stif_res string, code_stif_arret string, libelle_arret string,
    id_refa_lda string, id_zdc string, ida string, categorie_titre string, nb_vald string,
    _source_file string, _period_label string, _ingested_at timestamp
"""

SURFACE_DAILY_SCHEMA = """
    jour string, code_stif_trns string, code_stif_res string, code_stif_ligne string, libelle_ligne string,
    id_groupoflines string, categorie_titre string, nb_vald string,
    _source_file string, _period_label string, _ingested_at timestamp
"""

OPERATOR_STOPS_SCHEMA = """
    artid string, artversion string, artchanged timestamp, artname string, artxepsg2154 string,
    artyepsg2154 string, arrid string, arttype string, artfarezone string, arttown string,
    artpostalregion string, artgeopoint binary, _source_file string, _ingested_at timestamp
"""

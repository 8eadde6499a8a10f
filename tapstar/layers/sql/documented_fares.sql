SELECT unnest(['IMAGINE R', 'NAVIGO', 'AMETHYSTE', 'TST', 'FGT', 'AUTRE TITRE', 'NON DEFINI']) AS fare

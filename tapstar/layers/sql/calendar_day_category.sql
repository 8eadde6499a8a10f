SELECT *,
       CASE WHEN is_holiday OR isodow(jour) = 7 THEN 'DIJFP'
            WHEN isodow(jour) = 6 THEN if(is_vacation, 'SAVS', 'SAHV')
            ELSE if(is_vacation, 'JOVS', 'JOHV') END AS cat_jour
FROM (
    SELECT jour,
           count(*) FILTER (upper(trim(kind, ' ')) IN ('FERIE', 'PONT')) > 0 AS is_holiday,
           count(*) FILTER (upper(trim(kind, ' ')) = 'VACANCES') > 0 AS is_vacation
    FROM dim_calendar
    LEFT JOIN special_days ON jour BETWEEN first_day AND coalesce(last_day, first_day)
    GROUP BY jour
)

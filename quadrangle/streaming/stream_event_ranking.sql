SELECT * FROM {{event_ranking}}

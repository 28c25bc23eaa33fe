SELECT *
FROM (
    VALUES
        ('bronze', 'transactions', 20, 'event_date', (SELECT count(*) FROM card_transactions)),
        ('silver', 'transactions', 8, 'event_date', (SELECT count(*) FROM transactions)),
        ('silver', 'merchants', 4, NULL, (SELECT count(*) FROM merchants)),
        ('gold', 'features', 12, NULL, 0),
        ('gold', 'alerts', 6, NULL, 0)
) inventory (layer, table_name, column_count, partition_column, row_count)

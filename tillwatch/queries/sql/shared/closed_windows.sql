SELECT * FROM windows WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTES FROM card_transactions)

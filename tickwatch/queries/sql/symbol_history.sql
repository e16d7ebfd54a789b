WITH $label_history
SELECT * FROM label_history

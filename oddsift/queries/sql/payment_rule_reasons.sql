-- An expression: what the payment rules say about a row.
nullif(concat_ws('; ',
    CASE WHEN amount_to_account_avg_ratio > 5
        THEN printf('amount %.1fx account average (>5x threshold)', amount_to_account_avg_ratio) END,
    CASE WHEN coalesce(card_country != merchant_country, true) THEN printf(
        'card country %s ≠ merchant country %s', coalesce(card_country, 'None'), coalesce(merchant_country, 'None')
    ) END
), '')

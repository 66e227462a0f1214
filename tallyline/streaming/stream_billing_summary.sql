SELECT * FROM {{preview_billing}}

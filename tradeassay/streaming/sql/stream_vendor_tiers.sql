SELECT * FROM {{tbml_vendor_tiers}}

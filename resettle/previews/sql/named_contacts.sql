SELECT * FROM emergency_contacts WHERE name IS NOT NULL

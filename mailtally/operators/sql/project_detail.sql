SELECT email, agency, destination, activation, locator, created_at FROM contacts

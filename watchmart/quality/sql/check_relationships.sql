-- uses: clean_contracts, clean_registrations
SELECT * FROM clean_contracts ANTI JOIN clean_registrations USING (user_id)

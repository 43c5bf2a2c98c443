SELECT * FROM encounters SEMI JOIN config_homeless_facilities USING (facility_name)

SELECT * FROM $source_members

SELECT * FROM $flat_facts

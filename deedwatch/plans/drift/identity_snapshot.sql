SELECT DISTINCT nr, person_class FROM person_identities

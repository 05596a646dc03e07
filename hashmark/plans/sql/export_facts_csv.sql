SELECT * EXCLUDE (load_ts, yards), false AS current_roster_only FROM clean_facts

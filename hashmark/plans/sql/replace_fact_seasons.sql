SELECT * FROM stored_facts WHERE season NOT BETWEEN 2015 AND 2017
UNION ALL BY NAME
SELECT * FROM stamped_facts

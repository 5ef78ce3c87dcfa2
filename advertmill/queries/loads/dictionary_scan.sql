SELECT upper(name[1]) || name[2:] AS dictionary, token, min(label) AS label
FROM (SELECT lower(dictionary) AS name, token, label FROM dictionaries)
GROUP BY name, token

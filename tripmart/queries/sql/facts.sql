SELECT * EXCLUDE (origin) FROM delivered_facts WHERE origin = 'raw_trips'

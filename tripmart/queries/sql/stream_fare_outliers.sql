SELECT * EXCLUDE (origin) FROM outlying_facts WHERE origin = 'incoming_trips'

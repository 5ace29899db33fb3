SELECT *, list_concat(cleaning_faults, key_faults) AS faults FROM checked_trips WHERE origin = 'raw_trips'

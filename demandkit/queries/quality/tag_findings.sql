SELECT * EXCLUDE (modified_dttm, bad_value) FROM ${stream_value_range}

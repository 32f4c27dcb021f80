SELECT
    '^[\s\x0B]*([+-]?\d+)[\s\x0B]*$' AS whole_pattern,
    '^[\s\x0B]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0B]*$' AS number_pattern,
    '^[\s\x0B]*(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?)[\s\x0B]*$' AS time_pattern

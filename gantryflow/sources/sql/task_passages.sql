-- Every raw passage once per task whose dates include it.
SELECT t.*, p.*
FROM task_parameters t JOIN typed_passages p ON p.action_date BETWEEN t.start_date AND t.end_date

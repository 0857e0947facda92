SELECT seq, (generate_subscripts(numbers, 1) - 1)::INTEGER AS element_index, unnest(numbers) AS element_value
FROM number_lists

-- Storing the counts does not change them.
${count_by_location}

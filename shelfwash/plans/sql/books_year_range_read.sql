-- The books of 1985 to 1994.
SELECT isbn, title, author, year, publisher FROM $loaded_books WHERE year BETWEEN 1985 AND 1994

-- The books published after 2000.
SELECT title, author, year FROM $cleaned_books WHERE year > 2000

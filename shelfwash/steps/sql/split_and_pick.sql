-- The pieces of each title between shift marks.
SELECT
    isbn, len(pieces)::INT AS piece_count,
    pieces[1] AS first_piece, pieces[2] AS second_piece, pieces[-1] AS last_piece
FROM (SELECT isbn, string_split(title, '";') AS pieces FROM raw_books)

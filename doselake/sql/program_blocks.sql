-- The programs of the production logs.
SELECT * FROM labelled_blocks WHERE label = 'Program number'

-- An expression: the ASCII key of "text".
trim(regexp_replace(regexp_replace(
    translate(
        replace(replace(replace(regexp_replace(lower(text), '[\t\n\v\f\r]', ' ', 'g'), 'ß', 'ss'), 'œ', 'oe'), 'æ', 'ae'),
        'àáâäãåçèéêëğìíîïıłñòóôöõøşùúûüýÿ',
        'aaaaaaceeeegiiiiilnoooooosuuuuyy'),
    '[^a-z0-9:_ -]', '', 'g'), ' +', ' ', 'g'), ' ')

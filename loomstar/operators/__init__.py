"""DataFrame operators: conforming, canonical rules, dimension loads, fact upserts, repair,
integrity checks and reporting over the star."""

"""Entity resolution for breweries listed under multiple ids."""

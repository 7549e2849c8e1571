"""Sales and offer reports that accompany the suggestions."""

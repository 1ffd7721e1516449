"""Statistical models fitted to journeys and spend."""

"""DataFrame -> DataFrame operators over (area, period) panels."""

"""Reports built on the dimensional model: repositories, actors, pull requests, volume, networks and estimates."""

SELECT name, category AS sector FROM sector_projects

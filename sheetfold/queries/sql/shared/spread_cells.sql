cells[1] AS valeur1, cells[2] AS valeur2, cells[3] AS valeur3,
cells[4] AS valeur4, cells[5] AS valeur5, cells[6] AS valeur6
